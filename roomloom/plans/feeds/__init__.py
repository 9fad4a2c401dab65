"""Transform the three raw feeds into cleansed, typed and nested rooms and their JSON documents."""
