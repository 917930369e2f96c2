"""Time alignment and entity resolution for trainers, phones and accounts with clock skew or mismatched keys."""
