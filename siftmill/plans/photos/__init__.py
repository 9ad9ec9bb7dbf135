"""Jobs for food photos and their label manifests."""
