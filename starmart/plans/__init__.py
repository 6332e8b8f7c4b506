"""The warehouse jobs: sales and campaign star schemas, reports and checks."""
