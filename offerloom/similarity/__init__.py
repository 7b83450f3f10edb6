"""Vector similarity matching of candidates and offers, and evaluation of match quality."""
