"""Build a training dataset from the clean table: classes, splits, label text, revisions and profiles."""
