"""Jobs over a folder of landed tables, and the staged flow that writes the zones."""
