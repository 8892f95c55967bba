"""Query plans: the document builders and every query over the catalog, feeds and text."""
