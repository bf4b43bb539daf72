"""Jobs that migrate and replicate tables between databases."""
