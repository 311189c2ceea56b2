SELECT side, id, cluster_id, cluster_size FROM clusters
