"""Match analytics over the event archive: results, possession, passing, pressing and threat."""
