"""Language identification with unigram models over a fixed subword vocabulary."""
