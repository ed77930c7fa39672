"""DataFrame-to-DataFrame operators of the weekly risk workflow."""
