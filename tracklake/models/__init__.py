"""Models trained on listening data from all libraries."""
