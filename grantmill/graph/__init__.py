"""Networks of patents, classes, owners and inventors, and the algorithms that run on them."""
