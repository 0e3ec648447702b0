"""DataFrame -> DataFrame operators over events, requests and audio."""
