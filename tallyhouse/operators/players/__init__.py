"""Player-level operators that span the economy and chat data."""
