"""Object class names, ids and reference heights."""

# Road-user classes retained from label files, mapped to the ids used to train detectors.
CLASS_IDS = {"Car": 0, "Pedestrian": 1, "Cyclist": 2, "Van": 3, "Truck": 4}

# Classes included in an export by default.
EXPORT_CLASS_IDS = {"Car": 0, "Pedestrian": 1, "Cyclist": 2}

# Typical real-world height of each class in metres, used for the pinhole distance estimate.
CLASS_HEIGHTS_M = {
    "Car": 1.5,
    "Pedestrian": 1.7,
    "Cyclist": 1.7,
    "Van": 1.7,
    "Truck": 3.0,
}
# Fallback height for other classes that have not been calibrated yet.
DEFAULT_HEIGHT_M = 1.7

# Additional classes that appear in label files.
RARE_CLASSES = ("Tram", "Person_sitting")

# Class of the placeholder row that represents a frame with no objects in the clean table.
EMPTY_CLASS = "None"

# Class id for the unmatched side of a false negative or false positive.
BACKGROUND_ID = -1
