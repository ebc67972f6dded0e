"""The retail jobs: cleaning, consolidation, analyses, data checks and the staged pipeline."""
