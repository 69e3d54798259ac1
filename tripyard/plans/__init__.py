"""Multi-step jobs: the warehouse build, incremental refresh and publishing."""
