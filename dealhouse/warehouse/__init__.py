"""Insert-only star schema load: five dimensions, the deal fact table and the deal-product bridge table."""
