"""Column builders for location text, place payloads and UTC calendar values."""
