"""DataFrame-to-DataFrame operators over typed filing tables."""
