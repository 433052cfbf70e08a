SELECT * FROM customers SEMI JOIN {{top_groups_by_count}} USING (country)
