"""Jobs for preparing language-model training data: filters, de-duplication, mixing, tokenising, archives."""
