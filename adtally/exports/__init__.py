"""Line-level validation, parsing and loading of raw agency CSV exports."""
