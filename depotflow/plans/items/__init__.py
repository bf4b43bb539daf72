"""Item location, movement and loss analytics based on the state log."""
