"""Multi-step jobs that move data through the warehouse layers."""
