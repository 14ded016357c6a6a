"""Jobs that read a folder of feed tables and compose the operators."""
