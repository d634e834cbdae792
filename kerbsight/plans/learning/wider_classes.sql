SELECT ['Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck', 'Tram', 'Person_sitting'] AS classes
