"""Jobs that turn raw text tables into training data: filters, near-copy removal, masking, mixing, encoding."""
