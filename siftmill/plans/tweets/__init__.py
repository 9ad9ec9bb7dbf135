"""Jobs for hand-labelled tweets: label 1 is abusive, 0 is non-abusive."""
