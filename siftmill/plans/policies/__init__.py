"""Jobs for a wide table of insurance policies whose target indicates whether a claim was filed."""
