"""Late-delivery and demand models, each with a closed-form baseline and a boosted-tree variant."""
