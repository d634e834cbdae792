"""Extract the clean object table from raw image, label and calibration files."""
