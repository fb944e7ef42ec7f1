"""Stateless Column builders. Each returns a ``Column``; nothing here shuffles."""
