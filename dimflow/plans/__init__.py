"""Jobs over the customer tables: layers, loads, reports."""
