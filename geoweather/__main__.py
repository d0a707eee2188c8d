from geoweather.cli import main

main()
