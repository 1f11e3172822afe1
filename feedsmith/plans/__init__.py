"""The card-feed banking job, built from the generic operators."""
