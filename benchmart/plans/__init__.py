"""Multi-step jobs: loads into the warehouse, source choice, reports and exports."""
