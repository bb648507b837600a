"""Reports, views, dashboard feeds and analyses; ``jobs`` binds them to table paths."""
