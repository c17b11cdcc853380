"""End-to-end batch loads: from the cost service or from exports into a table or CSV reports."""
