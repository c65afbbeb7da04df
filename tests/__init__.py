"""Test suite for the library. Set the TEST_DATA_DIR environment variable to the sample data folder."""
