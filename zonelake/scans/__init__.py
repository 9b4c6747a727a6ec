"""MRI and EEG validation, inventories and reports. Invalid files yield rows, not job failures."""
