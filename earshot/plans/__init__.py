"""Multi-step load pipelines whose steps run in dependency order."""
