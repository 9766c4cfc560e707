"""Multi-step pipelines that build, test and publish the warehouse, or refresh it end to end."""
