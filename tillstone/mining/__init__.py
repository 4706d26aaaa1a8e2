"""Purchase data mining: product bundles, similar products and duplicate accounts."""
