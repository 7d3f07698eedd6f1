"""Customer demographics, value scoring and segmentation."""
