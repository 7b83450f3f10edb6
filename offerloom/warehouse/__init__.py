"""The star schema: dimensions, link tables, the offer fact table and the wide table built from them."""
