"""The jobs: staging results, marts, reports, refreshes and replays."""
