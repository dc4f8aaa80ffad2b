"""Tests for tillstream. Set TEST_DATA_DIR to the parent directory of the sample datasets."""
