"""The hot path: Structured Streaming jobs on forum posts and newly landed scans."""
