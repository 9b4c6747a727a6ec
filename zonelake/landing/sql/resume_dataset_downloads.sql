SELECT * FROM {{chosen_files}} WHERE {{is_started}} AND NOT {{is_fetched}}
