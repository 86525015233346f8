"""Writers: key-tab-value text, JSON Lines and per-run output directories."""
