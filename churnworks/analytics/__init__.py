"""Reports on customers, orders, sessions and pages, and campaigns based on churn scores."""
