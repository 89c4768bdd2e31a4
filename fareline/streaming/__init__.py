"""The pricing and delivery streams and the streaming roll-ups."""
