"""Jobs over a data folder and end-to-end pipelines."""
