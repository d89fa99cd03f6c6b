"""Readers of landed tables and API pages, and writers of warehouse tables and sheet change sets."""
