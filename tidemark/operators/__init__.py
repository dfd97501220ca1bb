"""DataFrame-to-DataFrame phases of a load and the checks that guard them."""
