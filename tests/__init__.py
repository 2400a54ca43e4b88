"""Library tests. They require the TEST_DATA_DIR environment variable; see the README."""
