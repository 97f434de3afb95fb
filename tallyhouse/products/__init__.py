"""Product master data that maps each tenant's channel SKUs to shared products."""
