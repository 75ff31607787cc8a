"""The daily load: raw, staging and production jobs, and the pipelines that orchestrate them."""
