"""Feeds from the seller platforms: daily order and sales reports, catalog, postings and stock."""
