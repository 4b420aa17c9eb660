"""A/A and A/B analysis of experiments that split users into arms."""
