"""The ten star schema measures and the reports built from them."""
