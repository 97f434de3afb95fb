"""Campaign, trend, assortment and stock availability analyses that supplement the dashboard."""
