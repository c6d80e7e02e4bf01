"""Quality filtering by perplexity under a trusted-text n-gram model, thresholded per language."""
