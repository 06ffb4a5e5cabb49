"""DataFrame operators over the order tables and the order spine."""
