"""Text processing for offers: token cleaning, word counts and term weighting."""
