"""Layer-to-layer jobs and ready-to-run jobs over a data folder."""
