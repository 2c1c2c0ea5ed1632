"""Full and incremental builds from raw trips through staging to the star schema."""
