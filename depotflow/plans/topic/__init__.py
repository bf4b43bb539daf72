"""Publishing to the item-state topic and batch processing of its messages."""
